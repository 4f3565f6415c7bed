"""Default job parameters, fixed so that results are reproducible."""

from datetime import date

#: Used in place of the current date. The CLI passes the actual date instead.
RUN_DATE = date(2026, 2, 1)

#: Cutoff for jobs that compare against, or train on, historical data.
CUTOFF_DATE = date(2025, 7, 1)

#: Files per batch when loading a full backlog, where batch boundaries do not matter.
BACKLOG_FILES_PER_BATCH = 1000
