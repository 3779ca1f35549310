"""Jobs over a folder holding the workload's tables, each taking (spark, data_dir).

reports, curation, loads and arrivals hold the jobs; the *_sql modules beside
them hold DuckDB SQL stating what the jobs return, used by the tests.
"""
