"""The search experiment's main table, with one row per client and day, and the stages that build it."""
