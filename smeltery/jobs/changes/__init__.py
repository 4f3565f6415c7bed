"""Jobs for alternative upsert strategies, history tracking and change data feeds."""
