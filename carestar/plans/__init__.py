"""The health-record pipeline: entries, silver, gold, quality, profile, reports."""
