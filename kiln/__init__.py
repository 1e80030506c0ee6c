"""kiln: a layered sales warehouse built on Spark DataFrames.

Raw CRM and ERP extracts are loaded into typed bronze tables, cleansed into
silver tables and published as a gold star schema, with reports, data-quality
checks, incremental and streaming jobs on top.  Every step is a DataFrame
transformation made of built-in Spark expressions, so Catalyst plans it and
Tungsten runs it; Python only drives the jobs.
"""

DEFAULT_AS_OF = "2025-01-01 00:00:00"
