-- uses: active_in_program contactable in_call_arm
FROM active_in_program INTERSECT FROM contactable INTERSECT FROM in_call_arm
