SELECT nullif(regexp_replace(COLUMNS(* EXCLUDE (arrival_id, arrived_at)), '[\r\n]', ' ', 'g'), '')
FROM daily_transactions
