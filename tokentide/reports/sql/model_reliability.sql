SELECT model_name, model_provider, sum(invocation_count)::BIGINT AS total_invocations,
    round(avg(success_rate_pct)::DECIMAL(38, 8), 1)::DOUBLE AS avg_success_rate,
    sum(error_count)::BIGINT AS total_errors, sum(timeout_count)::BIGINT AS total_timeouts,
    sum(rate_limited_count)::BIGINT AS total_rate_limited,
    round(avg(avg_latency_ms)::DECIMAL(38, 8))::DOUBLE AS avg_latency_ms,
    round(avg(p95_latency_ms)::DECIMAL(38, 8))::DOUBLE AS avg_p95_latency_ms,
    sum(total_cost_usd::DECIMAL(18, 4))::DOUBLE AS total_cost_usd
FROM ${model_perf} WHERE event_date BETWEEN '2026-03-01' AND '2026-04-16'
GROUP BY ALL ORDER BY avg_success_rate, model_name, model_provider
