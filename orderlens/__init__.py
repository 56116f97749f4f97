"""orderlens: customer and sales analytics on order data, written as Spark DataFrame jobs.

The package is layered:

* ``orderlens.sources``   -- typed table readers, JDBC reads, SQL text, client hand-off.
* ``orderlens.functions`` -- column expressions shared by the analyses (dates, exact percentages).
* ``orderlens.operators`` -- ``DataFrame -> DataFrame`` analyses: order gaps, purchase cycles,
  RFM grading, monthly sales, year-over-year, fan and Z charts, chart-ready tables.
* ``orderlens.plans``     -- named jobs that read a folder of tables and compose operators.
* ``orderlens.streaming`` -- incremental and Structured Streaming versions of the monthly,
  daily, gap, RFM and de-duplication jobs.
* ``orderlens.cli``       -- ``python -m orderlens run <job> --data <folder>``.
"""

__version__ = "0.1.0"
