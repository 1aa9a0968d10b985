"""martlane: marketplace analytics as Spark DataFrame jobs.

The package turns nine raw, all-string marketplace landing tables (orders, items,
payments, reviews, customers, sellers, products, geolocation and the category
translation) into typed staging views, dimensional marts, data-quality results,
profiles, business reports and models.  Every job is a lazy DataFrame plan that
Catalyst optimises; nothing is pulled to the Spark driver except one-row results.

Layout:

* ``sources``   -- reading landing tables, CSV ingest, export and inventory.
* ``functions`` -- column expressions: strict and lenient casts, labels, dates.
* ``operators`` -- reusable DataFrame operators: exact quintiles, top-k, checks,
  statistics, deduplication.
* ``plans``     -- staging views, the three mart projects, dashboard and report
  tables, validation suites and models, each a function of DataFrames.
* ``streaming`` -- incremental ingestion and per-day order counts.
* ``jobs``      -- one function per published query, taking ``(spark, root)``
  where ``root`` is the folder holding the landing tables.
"""

__version__ = "0.1.0"
