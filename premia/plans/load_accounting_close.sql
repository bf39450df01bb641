-- The accounting close as keyed in, premium as decimal.
SELECT party, month, CAST(premium AS DECIMAL(38, 9)) AS premium FROM accounting_close
