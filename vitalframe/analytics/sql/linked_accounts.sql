WITH RECURSIVE links AS (
    SELECT DISTINCT a.user_id, b.user_id AS partner
    FROM weigh_ins a JOIN weigh_ins b USING (grpid, measured_at)
    WHERE a.user_id <> b.user_id
), reached AS (
    SELECT DISTINCT user_id, user_id AS member FROM weigh_ins
    UNION
    SELECT r.user_id, l.partner FROM reached r JOIN links l ON l.user_id = r.member
)
SELECT user_id, min(member) AS household_id, count(*) AS household_size,
       (SELECT count(*) FROM links l WHERE l.user_id = r.user_id) AS direct_links
FROM reached r
GROUP BY user_id
