"""Jobs: each reads the named input tables from a folder and runs one report, load or check.

Job functions take ``(spark, folder)`` plus keyword parameters, and return a
DataFrame. Loads that write tables put them in a fresh folder under the shared
folder named by ``spark.checkpoint.dir`` unless given a ``target``.
"""
