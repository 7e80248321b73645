-- uses: events_with_json
WITH RECURSIVE moves AS (
    SELECT
        _event_id, wiki, title, nfc_normalize(extra ->> 'target') AS target,
        row_number() OVER (ORDER BY meta_dt, _event_id) AS turn
    FROM events_with_json
    WHERE type = 'log' AND (extra ->> 'log_type') = 'move'
        AND json_type(extra, 'target') = 'VARCHAR'
), successors AS (
    SELECT m.turn, min(s.turn) AS next_turn
    FROM moves AS m JOIN moves AS s ON s.wiki = m.wiki AND s.title = m.target AND s.turn > m.turn
    GROUP BY m.turn
), walks AS (
    SELECT turn AS first_turn, turn FROM moves
    UNION ALL
    SELECT first_turn, next_turn FROM walks JOIN successors USING (turn)
), ends AS (
    SELECT first_turn, max(turn) AS last_turn, count(*)::INTEGER AS hops FROM walks GROUP BY ALL
)
SELECT m._event_id, m.wiki, m.title, m.target, f.target AS final_title, hops
FROM ends JOIN moves AS m ON m.turn = first_turn JOIN moves AS f ON f.turn = last_turn
