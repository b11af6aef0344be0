"""landcheck: validation of delivered CSV files at scale on Apache Spark.

Given delivered lines, the manifests (tag files) that came with them and JSON
contracts describing their columns, landcheck checks each delivery's record
count, file name, primary key and column shape, flags rows that break a
mandatory, integer or date rule while keeping their original text, writes the
flagged data and compares re-sent files with what they replace.  Every check is
a DataFrame operator built from Spark's built-in functions, so one job validates
any number of deliveries and returns its verdicts as a table.
"""
