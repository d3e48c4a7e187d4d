SELECT model_name, model_provider, count(*) AS invocation_count,
    count(*) FILTER (status = 'success') AS success_count,
    count(*) FILTER (status = 'error') AS error_count,
    count(*) FILTER (status = 'timeout') AS timeout_count,
    count(*) FILTER (status = 'rate_limited') AS rate_limited_count,
    round(avg(total_latency_ms)::DECIMAL(38, 9), 1)::DOUBLE AS avg_latency_ms,
    list_sort(list(total_latency_ms))[round((count(total_latency_ms) - 1) * 0.50)::INT + 1]::DOUBLE AS p50_latency_ms,
    list_sort(list(total_latency_ms))[round((count(total_latency_ms) - 1) * 0.95)::INT + 1]::DOUBLE AS p95_latency_ms,
    list_sort(list(total_latency_ms))[round((count(total_latency_ms) - 1) * 0.99)::INT + 1]::DOUBLE AS p99_latency_ms,
    round(avg(time_to_first_token_ms)::DECIMAL(38, 9), 1)::DOUBLE AS avg_ttft_ms,
    sum(prompt_token_count)::BIGINT AS total_input_tokens,
    sum(response_token_count)::BIGINT AS total_output_tokens,
    round(sum(cost), 4)::DOUBLE AS total_cost_usd,
    round(avg(cost)::DECIMAL(38, 13), 6)::DOUBLE AS avg_cost_usd,
    round((100 * success_count / count(*))::DECIMAL(38, 9), 2)::DOUBLE AS success_rate_pct,
    round((100 * error_count / count(*))::DECIMAL(38, 9), 2)::DOUBLE AS error_rate_pct,
    event_date
FROM ${stored_events} WHERE event_type = 'model_response'
GROUP BY event_date, model_name, model_provider
