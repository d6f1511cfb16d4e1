SELECT row_no, if(trimmed(description) IS NULL, 'blank', 'ok') AS outcome, trimmed(description) AS as_text,
       (length(concat(description)) - length(concat(as_text)))::INTEGER AS trimmed_chars
FROM stg_transactions
