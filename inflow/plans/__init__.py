"""Ready-made jobs: each reads the standard tables of one data folder and runs one report or job.

Every job has the signature ``job(spark, data_dir, **params) -> DataFrame``
and pins the session time zone to UTC. Reference SQL constants next to a job
state the same result in plain SQL over the tables (as DuckDB views named
after them) and are used by the test-suite to check the job.
"""
