-- uses: premium_reconciliation
-- Partner-months differing from accounting, largest absolute gap first.
SELECT party_name, month, finance_gross_premium, accounting_premium, gross_vs_accounting_diff
FROM premium_reconciliation WHERE match_status = 'Difference'
ORDER BY abs(gross_vs_accounting_diff) DESC, party_name NULLS FIRST, month NULLS FIRST
