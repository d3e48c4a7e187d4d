SELECT event_date, event_id, model_name, priced::DOUBLE AS priced_cost_usd, estimated_cost_usd,
    (cost - priced)::DOUBLE AS difference_usd
FROM (SELECT *, round(0.001 * (prompt_token_count * input_usd_per_1k::DECIMAL(12, 6)
                               + response_token_count * output_usd_per_1k::DECIMAL(12, 6)), 6) AS priced
      FROM ${stored_events} LEFT JOIN model_prices USING (model_name))
WHERE event_type = 'model_response'
