SELECT doc_id, load_ts, club_id, scorer.team.name AS football_club, scorer.playedMatches,
    scorer.goals, scorer.assists, scorer.penalties, player_id,
    scorer.player.name AS player_name, scorer.player.section
FROM scorer_entries
