SELECT row_id, nu_ano_censo < max(nu_ano_censo) OVER () AS is_training FROM course_census
