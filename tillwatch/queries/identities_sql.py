"""Reference SQL for the linked identity queries."""

SHARED_PHONES = """
SELECT phone_number, count(DISTINCT email) AS email_count, count(DISTINCT agent_name) AS agent_count,
    count(*) AS transaction_count, count(*) FILTER (status = 'Failed') AS failed_count,
    min(created_at) AS first_seen, max(created_at) AS last_seen
FROM stored_transactions
GROUP BY phone_number
HAVING email_count > 1"""

_LINKS = """
contacts AS (SELECT DISTINCT email, phone_number FROM stored_transactions),
links AS (
    SELECT a.email AS a, b.email AS b, count(*) AS phones
    FROM contacts a JOIN contacts b USING (phone_number) GROUP BY ALL)"""

SIMILAR_EMAILS = f"""
WITH {_LINKS}
SELECT DISTINCT least(a, b) AS email_a, greatest(a, b) AS email_b, phones AS shared_phones
FROM (SELECT *, unnest(range(length(a))) AS kept FROM links WHERE a <> b)
WHERE left(a, kept) || substr(a, kept + 2) IN (b, left(b, kept) || substr(b, kept + 2))"""

IDENTITY_RINGS = f"""
WITH RECURSIVE {_LINKS},
reach AS (SELECT a, b FROM links UNION SELECT reach.a, links.b FROM reach JOIN links ON links.a = reach.b)
SELECT a AS email, min(b) AS ring_id, count(DISTINCT b) AS ring_emails, count(DISTINCT phone_number) AS ring_phones
FROM reach JOIN contacts ON contacts.email = b
GROUP BY a"""
