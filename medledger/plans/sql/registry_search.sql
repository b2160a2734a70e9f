-- The first 20 numbers listed for one place, smallest first.
SELECT number, state, city FROM npi_index
WHERE state = 'OR' AND city = 'Fernhaven'
ORDER BY number LIMIT 20
