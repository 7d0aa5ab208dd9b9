-- Column names that are sensitive only as the whole name.
['staff_id', 'worker_id', 'phone_number', 'mobile_number', 'email_address', 'home_address', 'residential_address',
 'postal_address', 'aadhaar_number', 'pan', 'bank_account_number', 'date_of_birth', 'dob', 'password_hash', 'pin',
 'otp', 'salary_inr', 'medical_information', 'medical_record', 'disciplinary_record']
