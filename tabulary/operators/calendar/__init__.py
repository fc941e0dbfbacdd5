"""Operators for read and write requests on independent event calendars stored in one table."""
