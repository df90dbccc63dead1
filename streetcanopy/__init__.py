"""streetcanopy: street-greenness analytics as Spark jobs.

The library scores each segment of a street network by how green it is:

* the street-view index averages the green view scores of street-level
  images whose 30 m buffer holds the segment's centroid;
* the land-use index measures the share of the segment's 30 m buffer under
  tree cover;
* the full index takes the street-view score where there is one and the
  land-use score otherwise, and records which one it used.

Everything is a DataFrame operation.  Geometry is a plain struct column
(see :mod:`streetcanopy.schema`), reprojection and measures are Column
math, spatial joins are grid-cell equi-joins, and exact polygon areas run in
a small NumPy kernel inside Arrow-batched tasks.
"""

__all__ = ["schema", "session"]
