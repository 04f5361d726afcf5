"""A PySpark data lake for polled JSON feeds of weather observations.

Responses are landed as JSON in a raw zone, cataloged, flattened into a Parquet zone and loaded into a typed
warehouse table. Reports, streaming jobs and models build on these layers. See the README for a package overview.
"""

__version__ = "0.1.0"
