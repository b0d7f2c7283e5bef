"""Reference SQL of the audits of the airline tables."""

from __future__ import annotations

SALES_DATA_AUDIT_SQL = """
WITH valid AS (
  SELECT f.flight_id, r.airplane_code FROM flights f JOIN routes r ON r.route_no = f.route_no
   AND f.scheduled_departure >= r.valid_from AND (r.valid_to IS NULL OR f.scheduled_departure < r.valid_to)),
failures AS (
  SELECT 'routes' AS table_name, 'overlap' AS rule, count(*) AS failed FROM routes a
   WHERE EXISTS (SELECT 1 FROM routes b WHERE a.route_no = b.route_no AND a.valid_from <> b.valid_from
     AND greatest(a.valid_from, b.valid_from)
         < least(coalesce(a.valid_to, TIMESTAMPTZ '9999-12-31'), coalesce(b.valid_to, TIMESTAMPTZ '9999-12-31')))
  UNION ALL SELECT 'flights', 'no_version', count(*) FROM flights WHERE flight_id NOT IN (SELECT flight_id FROM valid)
  UNION ALL SELECT 'bookings', 'no_ticket', count(*) FROM bookings WHERE book_ref NOT IN (SELECT book_ref FROM tickets)
  UNION ALL SELECT 'tickets', 'no_booking', count(*) FROM tickets WHERE book_ref NOT IN (SELECT book_ref FROM bookings)
  UNION ALL SELECT 'segments', 'no_ticket', count(*) FROM segments
   WHERE ticket_no NOT IN (SELECT ticket_no FROM tickets)
  UNION ALL SELECT 'segments', 'no_flight', count(*) FROM segments
   WHERE flight_id NOT IN (SELECT flight_id FROM flights)
  UNION ALL SELECT 'segments', 'unpriced', count(*) FROM segments WHERE price IS NULL
  UNION ALL SELECT 'segments', 'repeated',
   (SELECT count(*) FROM segments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM segments))
  UNION ALL SELECT 'boarding_passes', 'no_segment', count(*) FROM boarding_passes p
   WHERE NOT EXISTS (SELECT 1 FROM segments s WHERE s.ticket_no = p.ticket_no AND s.flight_id = p.flight_id)
  UNION ALL SELECT 'boarding_passes', 'repeated',
   (SELECT count(*) FROM boarding_passes) - (SELECT count(*) FROM (SELECT DISTINCT * FROM boarding_passes))
  UNION ALL SELECT 'boarding_passes', 'shared_seat', count(*) FROM boarding_passes p
   WHERE EXISTS (SELECT 1 FROM boarding_passes o
                 WHERE o.flight_id = p.flight_id AND o.seat_no = p.seat_no AND o.ticket_no <> p.ticket_no)
  UNION ALL SELECT 'boarding_passes', 'wrong_seat', count(*) FROM boarding_passes p
   WHERE (p.flight_id, p.seat_no) NOT IN (SELECT (flight_id, seat_no) FROM valid JOIN seats USING (airplane_code))),
sizes AS (
  SELECT 'airports' AS table_name, count(*) AS checked FROM airports UNION ALL SELECT 'seats', count(*) FROM seats
  UNION ALL SELECT 'routes', count(*) FROM routes UNION ALL SELECT 'flights', count(*) FROM flights
  UNION ALL SELECT 'bookings', count(*) FROM bookings UNION ALL SELECT 'tickets', count(*) FROM tickets
  UNION ALL SELECT 'segments', count(*) FROM segments
  UNION ALL SELECT 'boarding_passes', count(*) FROM boarding_passes)
SELECT table_name, 'rows' AS rule, checked, 0 AS failed FROM sizes
UNION ALL SELECT table_name, rule, checked, failed FROM failures JOIN sizes USING (table_name)"""

BOOKING_RECONCILIATION_SQL = """
SELECT b.book_ref, b.total_amount, count(DISTINCT t.ticket_no) AS tickets, count(s.flight_id) AS legs,
       count(*) FILTER (s.flight_id IS NOT NULL AND s.price IS NULL) AS unpriced,
       coalesce(sum(s.price), 0) AS legs_total, b.total_amount - coalesce(sum(s.price), 0) AS difference
FROM bookings b LEFT JOIN tickets t USING (book_ref)
LEFT JOIN (SELECT DISTINCT * FROM segments) s ON s.ticket_no = t.ticket_no
GROUP BY b.book_ref, b.total_amount HAVING b.total_amount <> coalesce(sum(s.price), 0)"""

TIMETABLE_FULFILMENT_SQL = """
WITH versions AS (
  SELECT *, coalesce(valid_to, TIMESTAMPTZ '9999-12-31') AS until FROM routes),
promises AS (
  SELECT route_no, valid_from, day + to_seconds(scheduled_time_s) AS departure
  FROM versions, generate_series(TIMESTAMPTZ '2025-06-01', TIMESTAMPTZ '2025-11-30', INTERVAL 1 DAY) AS g(day)
  WHERE list_contains(days_of_week, isodow(day)) AND day + to_seconds(scheduled_time_s) >= valid_from
    AND day + to_seconds(scheduled_time_s) < until),
flown AS (
  SELECT v.route_no, v.valid_from, f.scheduled_departure AS departure, f.status,
         epoch_us(f.actual_departure) - epoch_us(f.scheduled_departure) AS late
  FROM flights f JOIN versions v ON v.route_no = f.route_no
   AND f.scheduled_departure >= v.valid_from AND f.scheduled_departure < v.until
  WHERE f.scheduled_departure >= TIMESTAMPTZ '2025-06-01' AND f.scheduled_departure < TIMESTAMPTZ '2025-12-01'),
kept AS (
  SELECT p.route_no, p.valid_from, count(f.departure) AS n, count(*) FILTER (f.status <> 'Cancelled') AS operated
  FROM promises p LEFT JOIN flown f USING (route_no, valid_from, departure)
  GROUP BY p.route_no, p.valid_from, p.departure)
SELECT r.route_no, r.valid_from,
       (SELECT count(*) FROM kept k WHERE k.route_no = r.route_no AND k.valid_from = r.valid_from) AS promised,
       (SELECT count(*) FROM kept k WHERE k.route_no = r.route_no AND k.valid_from = r.valid_from
          AND operated > 0) AS flown,
       (SELECT count(*) FROM kept k WHERE k.route_no = r.route_no AND k.valid_from = r.valid_from
          AND n > 0 AND operated = 0) AS cancelled,
       (SELECT count(*) FROM kept k WHERE k.route_no = r.route_no AND k.valid_from = r.valid_from AND n = 0) AS missing,
       (SELECT count(*) FROM flown f ANTI JOIN promises p USING (route_no, valid_from, departure)
         WHERE f.route_no = r.route_no AND f.valid_from = r.valid_from) AS extra,
       (SELECT avg(late) / 1e6 FROM flown f
         WHERE f.route_no = r.route_no AND f.valid_from = r.valid_from) AS mean_delay_s
FROM routes r"""
