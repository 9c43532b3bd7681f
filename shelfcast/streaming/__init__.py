"""Incremental weekly demand: idempotent batch merges and a Structured Streaming job."""

from shelfcast.streaming.weekly import merge_weekly_demand, start_weekly_demand_stream, weekly_demand

__all__ = ["merge_weekly_demand", "start_weekly_demand_stream", "weekly_demand"]
