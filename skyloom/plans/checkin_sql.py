"""Reference SQL (DuckDB dialect) for batch check-in with seed 0, in a serial-style form."""

CHECK_IN_BATCH_SQL = """
WITH req AS (SELECT request_id, ticket_no, flight_id FROM service_requests WHERE kind = 'checkin'),
seg AS (SELECT ticket_no, flight_id, min(fare_conditions) AS fare_conditions FROM segments GROUP BY 1, 2),
plane AS (SELECT f.flight_id, r.airplane_code FROM flights f JOIN routes r
          ON r.route_no = f.route_no AND r.valid_from <= f.scheduled_departure
         AND (r.valid_to IS NULL OR f.scheduled_departure < r.valid_to)),
r AS (
  SELECT q.*, s.fare_conditions,
         EXISTS (SELECT 1 FROM boarding_passes b WHERE b.ticket_no = q.ticket_no AND b.flight_id = q.flight_id) AS has_pass,
         row_number() OVER (PARTITION BY q.ticket_no, q.flight_id ORDER BY q.request_id) = 1 AS first
  FROM req q LEFT JOIN seg s ON s.ticket_no = q.ticket_no AND s.flight_id = q.flight_id),
cand AS (
  SELECT *, row_number() OVER (PARTITION BY flight_id, fare_conditions ORDER BY request_id) AS k
  FROM r WHERE fare_conditions IS NOT NULL AND NOT has_pass AND first),
free AS (
  SELECT p.flight_id, s.fare_conditions, s.seat_no,
         row_number() OVER (PARTITION BY p.flight_id, s.fare_conditions
                            ORDER BY md5('0|' || CAST(p.flight_id AS VARCHAR) || '|' || s.seat_no), s.seat_no) AS k
  FROM plane p JOIN (SELECT DISTINCT airplane_code, seat_no, fare_conditions FROM seats) s
    ON s.airplane_code = p.airplane_code
  WHERE NOT EXISTS (SELECT 1 FROM boarding_passes b WHERE b.flight_id = p.flight_id AND b.seat_no = s.seat_no)),
granted AS (
  SELECT c.request_id, c.ticket_no, c.flight_id, f.seat_no,
         CAST(coalesce((SELECT max(boarding_no) FROM boarding_passes b WHERE b.flight_id = c.flight_id), 0)
              + row_number() OVER (PARTITION BY c.flight_id ORDER BY c.request_id) AS INTEGER) AS boarding_no
  FROM cand c JOIN free f ON f.flight_id = c.flight_id AND f.fare_conditions = c.fare_conditions AND f.k = c.k)
SELECT r.request_id,
       CASE WHEN g.seat_no IS NOT NULL THEN 'accepted' ELSE 'rejected' END AS status,
       CASE WHEN r.fare_conditions IS NULL THEN 'Ticket not found'
            WHEN r.has_pass THEN 'Already checked in'
            WHEN g.seat_no IS NOT NULL THEN NULL
            WHEN NOT r.first AND EXISTS (SELECT 1 FROM granted g2 WHERE g2.ticket_no = r.ticket_no
                                         AND g2.flight_id = r.flight_id) THEN 'Already checked in'
            ELSE 'No seats left' END AS reason,
       g.seat_no, g.boarding_no
FROM r LEFT JOIN granted g ON g.request_id = r.request_id"""
