"""Default job parameters. Each can be overridden where it is used."""

from datetime import date

# Taxonomy code prefixes that identify the two cohorts.
PHYSICIAN_PREFIX = "20"
PSYCHOLOGIST_PREFIX = "103T"

# Taxonomy labels for the same cohorts.
PHYSICIAN_CATEGORY = "Physicians"
PSYCHOLOGIST_CLASSIFICATION = "Psychologist"

# States and inclusive date range for the size and daily reports.
REPORT_STATES = ("FL", "TX", "CA", "NY")
SERIES_START = date(2017, 3, 1)
SERIES_END = date(2017, 5, 1)

# Registry launch date, snapshot date and last date of the update feed.
REGISTRY_START = date(2005, 5, 23)
SNAPSHOT_DAY = date(2017, 5, 7)
FEED_END = date(2017, 10, 31)
