"""Book-rating analytics on PySpark: filtering, graph ranking and recommendations."""

__version__ = "0.1.0"
