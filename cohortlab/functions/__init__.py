"""Column-level helpers.  Each returns a ``Column`` built from Spark built-ins."""
