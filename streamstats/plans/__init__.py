"""Named jobs: ``job(spark, data_dir, **params) -> DataFrame``.

Each job reads the stored tables it needs from ``data_dir`` and returns its
result lazily; nothing is collected on the driver.
"""
