"""Jobs and reports.  Each public job is a function of ``(spark, root)``.

``root`` is the folder that holds the landed tables (``flight_records``,
``flight_feed``, ``airline_registry``, ``airport_service``, ``lookup_log``), each a
Parquet dataset named ``<table>.parquet``.
"""
