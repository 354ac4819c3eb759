"""Order analytics on Spark for a restaurant loyalty scheme and a pizza delivery service."""

__version__ = "0.1.0"
