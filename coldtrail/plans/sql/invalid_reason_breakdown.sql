-- Per date: rejects in total and in the audit buckets.
{readings}
SELECT * FROM breakdown
