"""Reference SQL (DuckDB dialect) for the reports on sold legs."""

_VERSIONED = """
legs AS (SELECT DISTINCT ticket_no, flight_id, fare_conditions, price FROM segments),
versioned AS (
  SELECT f.flight_id, f.scheduled_departure, r.departure_airport, r.arrival_airport, r.airplane_code
  FROM flights f JOIN routes r ON r.route_no = f.route_no AND f.scheduled_departure >= r.valid_from
   AND (r.valid_to IS NULL OR f.scheduled_departure < r.valid_to)
  WHERE f.status <> 'Cancelled'
  QUALIFY row_number() OVER (PARTITION BY f.flight_id ORDER BY r.valid_from DESC) = 1)"""

OVERSOLD_LEGS_SQL = "WITH" + _VERSIONED + """,
ranked AS (
  SELECT l.flight_id, l.fare_conditions, l.ticket_no, t.book_ref,
         (SELECT count(DISTINCT s.seat_no) FROM seats s
          WHERE s.airplane_code = v.airplane_code AND s.fare_conditions = l.fare_conditions) AS capacity,
         row_number() OVER (PARTITION BY l.flight_id, l.fare_conditions
                            ORDER BY b.book_date NULLS LAST, b.book_ref NULLS LAST, l.ticket_no) AS position
  FROM legs l JOIN versioned v USING (flight_id) LEFT JOIN tickets t ON t.ticket_no = l.ticket_no
  LEFT JOIN bookings b ON b.book_ref = t.book_ref
  WHERE v.scheduled_departure >= TIMESTAMPTZ '2025-12-01')
SELECT * FROM ranked WHERE position > capacity"""

DOUBLE_BOOKINGS_SQL = """
WITH legs AS (
  SELECT DISTINCT t.passenger_id, s.ticket_no, s.flight_id, f.scheduled_departure AS leaves, f.scheduled_arrival AS lands
  FROM segments s JOIN tickets t USING (ticket_no) JOIN flights f USING (flight_id) WHERE f.status <> 'Cancelled')
SELECT a.passenger_id, a.ticket_no, a.flight_id, count(*) AS clashes,
       count(*) FILTER (a.flight_id = b.flight_id) AS same_flight
FROM legs a JOIN legs b ON a.passenger_id = b.passenger_id
 AND (a.ticket_no, a.flight_id) <> (b.ticket_no, b.flight_id)
 AND (a.flight_id = b.flight_id OR (a.leaves < b.lands AND b.leaves < a.lands))
GROUP BY ALL"""

ROUTE_REVENUE_SQL = "WITH" + _VERSIONED + """,
flown AS (
  SELECT v.*, (SELECT count(*) FROM seats s WHERE s.airplane_code = v.airplane_code) AS seats,
         (SELECT count(*) FROM legs l WHERE l.flight_id = v.flight_id) AS tickets,
         (SELECT sum(price) FROM legs l WHERE l.flight_id = v.flight_id) AS revenue
  FROM versioned v WHERE v.scheduled_departure < TIMESTAMPTZ '2025-12-01')
SELECT CAST(date_trunc('month', scheduled_departure) AS DATE) AS month, departure_airport, arrival_airport,
       count(*) AS flights, CAST(sum(seats) AS BIGINT) AS seats, CAST(sum(tickets) AS BIGINT) AS tickets,
       coalesce(sum(revenue), 0) AS revenue, CAST(sum(tickets) AS DOUBLE) / nullif(sum(seats), 0) AS load
FROM flown GROUP BY 1, 2, 3"""
