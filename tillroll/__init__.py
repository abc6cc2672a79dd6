"""Profile, clean, segment and report on retail invoice lines with Apache Spark."""
