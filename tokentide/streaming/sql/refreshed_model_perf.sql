WITH silver_events AS ${bronze_to_silver} SELECT * FROM ${model_perf}
