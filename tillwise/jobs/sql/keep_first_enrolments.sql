SELECT * FROM first_enrolments
