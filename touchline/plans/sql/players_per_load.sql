-- What each load says about each player.
SELECT * FROM cleaned_players
QUALIFY row_number() OVER (
    PARTITION BY player_id, load_ts
    ORDER BY fetched_at DESC, doc_id DESC, outer_no DESC, inner_no DESC
) = 1
