"""skyshelf: a Spark-native catalog of cloud compute instance types.

Provider price lists, spec listings and documentation pages become one
27-column catalog per (cloud, region, snapshot_date) scope; views and
price/performance analyses run over that catalog as DataFrame jobs.
"""

__all__ = ["schema"]
