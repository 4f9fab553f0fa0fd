-- Centres whose non-null type is not one of the six accepted values, compared exactly.
SELECT id, type FROM centres
WHERE type IS NOT NULL AND type NOT IN ('CADA', 'HUDA', 'PRAHDA', 'CPH', 'CAES', 'DISPOSITIF REFUGIES')
