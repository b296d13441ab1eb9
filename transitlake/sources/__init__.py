"""Readers for the publisher's catalog and for landed CSV files and workbooks."""
