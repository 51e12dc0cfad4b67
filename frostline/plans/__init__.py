"""Job definitions, grouped by subject. There are three kinds of entry point:

* ``start_...(spark, source, output, every=None)`` starts a restartable streaming job;
* a verb such as ``load_clean_files(spark, source, output)`` runs a batch job that writes a result;
* a noun such as ``jump_alert_stream(spark, data_dir)`` is a query. It runs its job on a directory
  of tables, replaying input streams in arrival order, and returns the result.
"""
