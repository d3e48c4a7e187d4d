WITH RECURSIVE visits AS (
    SELECT DISTINCT session_id, conversation_id FROM silver_events WHERE session_id IS NOT NULL
), reachable (session_id, other) AS (
    SELECT session_id, session_id FROM visits
    UNION
    SELECT reachable.session_id, onward.session_id
    FROM reachable JOIN visits ON visits.session_id = other
    JOIN visits AS onward ON onward.conversation_id = visits.conversation_id
), threads AS (
    SELECT session_id, min(other) AS thread_id FROM reachable GROUP BY ALL
)
SELECT DISTINCT session_id, thread_id, count(DISTINCT session_id) OVER thread AS thread_sessions,
    count(DISTINCT conversation_id) OVER thread AS thread_conversations
FROM threads JOIN visits USING (session_id) WINDOW thread AS (PARTITION BY thread_id)
