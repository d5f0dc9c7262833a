-- Rule failures plus deduplicated readings of unknown devices.
{readings}
SELECT * FROM quarantine
