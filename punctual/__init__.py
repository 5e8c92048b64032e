"""An incremental bronze, silver and gold warehouse for flight punctuality data, on PySpark."""

__version__ = "0.1.0"
