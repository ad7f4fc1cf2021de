"""Jobs: compositions of operators over the tables of a data folder.  Each
public job takes ``(spark, folder)`` plus keyword parameters and returns a
DataFrame."""
