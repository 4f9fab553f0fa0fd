-- Memberships occurring more than once; NULL is a value like any other.
SELECT code_commune_insee, code_bassin_bmo, count(*)::BIGINT AS n_rows
FROM basin_members
GROUP BY code_commune_insee, code_bassin_bmo
HAVING count(*) > 1
