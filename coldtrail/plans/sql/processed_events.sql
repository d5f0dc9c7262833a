-- Valid, deduplicated readings of known devices, enriched and classified.
{readings}
SELECT * FROM processed
