"""Structured Streaming jobs over ticks, feed messages and daily bars.

Feeds replay old ticks and deliver others a session late. Each tick must be processed exactly once,
so no job uses a watermark to drop rows. The required state is stored in partitioned tables, and a
micro-batch reads at most the partitions it affects. Checkpoints only track which files have been
read, so a stream can use a new checkpoint for each landing directory and keep its tables.
"""
