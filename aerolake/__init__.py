"""aerolake: civil-aviation landing data taken from raw files to reports on Spark.

The library is a set of DataFrame-to-DataFrame functions grouped by concern:

* ``sources``   -- reading the landed tables, raw CSV/JSON files and the flight feed,
                   and the writers for the silver/gold layers and the lookup log.
* ``functions`` -- column expressions: strict time and date parsing, code pairs,
                   reply classification, header normalisation, column protection.
* ``operators`` -- reusable relational building blocks: top-n per group, latest row
                   per key, size-checked dimension joins, graph iterations, sketches.
* ``plans``     -- the jobs and reports, each a function of ``(spark, root)`` where
                   ``root`` is the folder holding the landed tables.
* ``streaming`` -- Structured Streaming versions of the feed jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
