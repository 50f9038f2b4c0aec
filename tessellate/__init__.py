"""tessellate: PySpark jobs for epidemic panels, property records, payroll, price
monitoring, model selection, stochastic optimisation and offline reinforcement learning.

Every job is a plain function over DataFrames. Query entry points live in
``tessellate.plans`` and take ``(spark, base_dir)``, where ``base_dir`` is a folder
holding one Parquet file per table (``<base_dir>/<table>.parquet``).
"""

__version__ = "0.1.0"
