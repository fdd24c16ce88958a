"""Queries: each function takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is a folder holding the project's tables as Parquet
(``yellow_trips``, ``green_trips``, ``fhv_trips``, ``hvfhv_trips``,
``taxi_zones``, ``poi_places``, ``weather_records``).
"""
