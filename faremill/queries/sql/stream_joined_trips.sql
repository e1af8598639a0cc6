SELECT * FROM $joined_trips
