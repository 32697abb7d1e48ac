"""Layered (bronze, silver, gold) warehouse jobs for a news publisher's reading and ad data, on Spark."""
