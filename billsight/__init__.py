"""billsight: gas-utility billing and field-activity reports on Apache Spark.

Reports pair field activities with the bills of their area and offer
drill-down option lists, filtered and paged detail reports, text search,
hierarchical summaries, chart series, exports, data loads with quarantine,
and streaming intake. Every job is a DataFrame plan that Spark runs at scale.
"""
