"""Ready-made jobs over a folder of log tables.

Every function here takes ``(spark, folder)``, reads the tables it needs from
``folder`` and returns a DataFrame; the ones that write (reports, archives,
published logs) put their output under the session's shared scratch root and
return what they read back.  Each module keeps, beside a job, the SQL that
states the same result over the raw tables where SQL can state it.
"""
