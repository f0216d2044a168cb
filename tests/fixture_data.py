"""A small hand-made trip and weather feed (all rows invented for the tests).

Row n of the trip file has trip_duration 60 * n.  Each row exercises an edge:
two layouts of one bike's day, unpadded and padded dates, a short
timestamp, blank and marker fields, a quoted comma, an unreadable date, a
decimal birth year, a renamed station, and days without usable weather.
"""

TRIPS_CSV = """\
trip_duration,start_time,stop_time,start_station_id,start_station_name,start_station_latitude,start_station_longitude,end_station_id,end_station_name,end_station_latitude,end_station_longitude,bike_id,user_type,birth_year,gender
60,2014-09-01 08:00:00,2014-09-01 08:01:00,1,Alder St,40.71,-74.01,2,Birch Ave,40.72,-74.02,100,Subscriber,1980,1
120,9/1/2014 09:00:00,9/1/2014 09:02:00,1,Alder St,40.71,-74.01,2,Birch Ave,40.72,-74.02,100,Subscriber,1990,2
180,09/01/2014 10:00:00,09/01/2014 10:03:00,2,Birch Ave,40.72,-74.02,1,Alder St,40.71,-74.01,99,Subscriber,1980,1
240,9/2/2014 7:05,9/2/2014 7:09,1,Alder St,40.71,-74.01,2,Birch Ave,40.72,-74.02,100,Subscriber,1980,1
300,2014-09-02 11:00:00,2014-09-02 11:05:00,1,Alder St,40.71,-74.01,1,Alder St,40.71,-74.01,100,Customer,,0
360,2014-12-23 12:00:00,2014-12-23 12:06:00,2,Birch Avenue,40.72,-74.02,1,Alder St,40.71,-74.01,101,Subscriber,1980,2
420,2014-09-03 08:00:00,2014-09-03 08:07:00,1,Alder St,40.71,-74.01,2,Birch Ave,40.72,-74.02,102,Subscriber,1990,1
480,2014-09-04 08:00:00,2014-09-04 08:08:00,1,\\N,40.71,-74.01,2,Birch Ave,40.72,-74.02,102,Subscriber,1990,1
540,2014-09-02 13:00:00,2014-09-02 13:09:00,2,Birch Ave,40.72,-74.02,,,,,103,Subscriber,1980,
600,2014-09-02 14:00:00,2014-09-02 14:10:00,3,"Cedar Pl, North",40.73,-74.03,1,Alder St,40.71,-74.01,104,Customer,\\N,0
660,20140902 15:00:00,20140902 15:11:00,1,Alder St,40.71,-74.01,2,Birch Ave,40.72,-74.02,105,Subscriber,1980,1
720,2014-09-02 16:00:00,2014-09-02 16:12:00,2,Birch Ave,40.72,-74.02,1,Alder St,40.71,-74.01,106,Subscriber,1985.0,2
"""

WEATHER_CSV = """\
weather_date,prcp,snow,snwd,tmin,tmax
2014-09-01,0.0,0.0,0.0,70,88
2014-09-02,0.5,0.0,0.0,68,80
2014-09-03,,0.0,0.0,66,79
2014-12-23,0.25,1.5,2.0,28,35
2014-12-24,1.0,0.0,1.0,33,41
"""
