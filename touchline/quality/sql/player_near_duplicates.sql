-- Compares all pairs with the same birth date. levenshtein() counts bytes here, so both names are
-- first spelt with one byte per distinct code point of the pair.
SELECT * EXCLUDE (alphabet), levenshtein(
    array_to_string([chr(list_position(alphabet, c)::INT) FOR c IN split(name_a, '')], ''),
    array_to_string([chr(list_position(alphabet, c)::INT) FOR c IN split(name_b, '')], '')
)::INT AS edits
FROM (
    SELECT a.player_id AS player_id_a, b.player_id AS player_id_b, a.date_of_birth,
        a.player_name AS name_a, b.player_name AS name_b,
        list_distinct(split(a.player_name || b.player_name, '')) AS alphabet
    FROM silver_dim_players a
    JOIN silver_dim_players b ON a.date_of_birth = b.date_of_birth AND a.player_id < b.player_id
    WHERE length(a.player_name) >= 6 AND length(b.player_name) >= 6
)
WHERE edits <= 2
