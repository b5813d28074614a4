"""PySpark analytics for the session logs of a document search service."""

__version__ = "0.1.0"
