"""Scheduled jobs: load, build, report, the full daily run and incremental refreshes.

Each job tags its writes with a batch label that identifies their inputs. Reruns are idempotent:
a restarted job skips tables that already have the label and never appends the same data twice.
"""
