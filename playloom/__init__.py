"""playloom: Spark jobs for ingesting and analysing music listening history.

The package turns raw recent-plays and artist-info responses into typed tables,
appends plays to a day-partitioned history that is safe to reload, keeps an
artist dimension current, and answers listening reports. Every operator is a
DataFrame-in, DataFrame-out function so one code path serves a single day, a
multi-year backfill or a stream.
"""
