-- Column names that are sensitive as any part of a name.
['employee_id', 'emp_id', 'subscriber_id', 'phone', 'mobile', 'contact_number', 'email', 'address', 'aadhaar',
 'pan_number', 'passport_number', 'bank_account', 'password', 'secret', 'token', 'api_key', 'salary', 'compensation']
