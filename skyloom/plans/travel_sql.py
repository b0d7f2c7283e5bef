"""Reference SQL (DuckDB dialect) for the travel queries; see ``pricing_sql``."""

from skyloom.plans.pricing_sql import AS_OF_SQL, pricing_ctes

_SOLD = """,
dseg AS (SELECT DISTINCT ticket_no, flight_id, fare_conditions, price FROM segments),
occ AS (
  SELECT p.*, coalesce((SELECT count(*) FROM dseg d
                        WHERE d.flight_id = p.flight_id AND d.fare_conditions = p.fare_conditions), 0) AS sold
  FROM prices p)
"""

LIST_AIRPORTS_SQL = "SELECT airport_code, airport_name.en AS airport_name, city.en AS city FROM airports"

LIST_CITIES_SQL = "SELECT DISTINCT city.en AS city_en, city.ru AS city_ru FROM airports"

AIRPORTS_IN_CITY_SQL = """
SELECT airport_code, airport_name.en AS name_en, airport_name.ru AS name_ru
FROM airports WHERE city.en = 'Minrin' OR city.ru = 'Minrin'"""

INBOUND_SCHEDULE_SQL = """
SELECT arrival_airport AS airport_code, route_no, valid_from, days_of_week,
       strftime(TIMESTAMP '2000-01-01' + to_seconds(((scheduled_time_s + duration_s) % 86400)), '%H:%M:%S')
         AS arrival_time,
       departure_airport AS origin
FROM routes"""

OUTBOUND_SCHEDULE_SQL = """
SELECT departure_airport AS airport_code, route_no, valid_from, days_of_week,
       strftime(TIMESTAMP '2000-01-01' + to_seconds(scheduled_time_s % 86400), '%H:%M:%S') AS departure_time,
       arrival_airport AS destination
FROM routes"""

ROUTE_VERSIONS_SQL = """
SELECT route_no, valid_from, valid_to, departure_airport, arrival_airport, airplane_code, days_of_week,
       scheduled_time_s, duration_s
FROM routes WHERE departure_airport = 'MGM' AND arrival_airport = 'DUV'"""

BOOKING_TICKETS_SQL = """
SELECT t.book_ref, t.ticket_no, t.passenger_name FROM tickets t
WHERE EXISTS (SELECT 1 FROM bookings b WHERE b.book_ref = t.book_ref)"""

TICKET_SEGMENTS_SQL = pricing_ctes() + """,
dseg AS (SELECT DISTINCT ticket_no, flight_id, fare_conditions, price FROM segments)
SELECT d.ticket_no, d.flight_id, d.fare_conditions, d.price, p.departure_airport, p.arrival_airport,
       p.scheduled_departure
FROM dseg d JOIN prices p ON p.flight_id = d.flight_id AND p.fare_conditions = d.fare_conditions"""

BOARDING_PASS_LOOKUP_SQL = """
SELECT DISTINCT ticket_no, flight_id, boarding_no, seat_no FROM boarding_passes
WHERE ticket_no = '0000432001691' AND flight_id = 1"""

FLIGHT_MANIFEST_SQL = """
SELECT DISTINCT seat_no, ticket_no, boarding_no FROM boarding_passes WHERE flight_id = 1"""

SEAT_OCCUPANCY_SQL = pricing_ctes() + _SOLD + """
SELECT flight_id, fare_conditions, class_capacity, sold, class_capacity - sold AS free_seats,
       coalesce(sold < class_capacity, false) AS available
FROM occ"""

TOP_FREE_SEATS_SQL = pricing_ctes() + _SOLD + """
SELECT flight_id, scheduled_departure, departure_airport, arrival_airport,
       class_capacity - sold AS free_seats, fare_conditions
FROM occ WHERE class_capacity - sold > 0
ORDER BY free_seats DESC, flight_id, fare_conditions LIMIT 10"""

OFFER_BOARD_SQL = pricing_ctes() + _SOLD + """
SELECT flight_id, fare_conditions, departure_airport, arrival_airport, scheduled_departure,
       recommended_price, class_capacity - sold AS free_seats
FROM occ WHERE sold < class_capacity"""

BUSIEST_DAYS_SQL = pricing_ctes() + """
SELECT CAST(timezone('UTC', scheduled_departure) AS DATE) AS day, count(*) AS flights_count
FROM prices GROUP BY 1 ORDER BY flights_count DESC, day LIMIT 10"""

PAIR_PRICES_SQL = pricing_ctes() + """
SELECT flight_id, scheduled_departure, departure_airport, arrival_airport, fare_conditions, recommended_price
FROM prices WHERE departure_airport = 'VLD' AND arrival_airport = 'NIW'
ORDER BY scheduled_departure, flight_id, fare_conditions LIMIT 20"""

FREE_SEAT_MAP_SQL = f"""
WITH fut AS (
  SELECT f.flight_id, r.airplane_code
  FROM flights f JOIN routes r
    ON r.route_no = f.route_no AND r.valid_from <= f.scheduled_departure
   AND (r.valid_to IS NULL OR f.scheduled_departure < r.valid_to)
  WHERE f.status <> 'Cancelled' AND f.scheduled_departure >= {AS_OF_SQL})
SELECT fut.flight_id, s.seat_no, s.fare_conditions
FROM fut JOIN (SELECT DISTINCT airplane_code, seat_no, fare_conditions FROM seats) s
  ON s.airplane_code = fut.airplane_code
WHERE s.seat_no NOT IN (SELECT b.seat_no FROM boarding_passes b WHERE b.flight_id = fut.flight_id)"""
